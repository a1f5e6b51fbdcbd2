"""Suffix array construction for one shard with SA-IS (Nong, Zhang and Chan, 2009), and its permuted LCP array
(Kärkkäinen, Manzini and Puglisi, 2009). The implicit end-of-text sentinel sorts before every symbol.
"""

import numpy as np

_PENDING = -1
# Below this many ready suffixes, NumPy call overhead makes a plain loop over the next slots faster.
_MIN_VECTORIZED_SUFFIXES = 48
_SLOTS_PER_LOOP = 256
_WORD_BATCH_SIZE = 4096


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of an array of unsigned integers in linear time."""
    if len(text) < 2:
        return np.arange(len(text))
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    sa = _induced_sort(text, is_s_type, lms_positions)
    if len(lms_positions) < 2:
        return sa
    substring_order, reduced_text = _rank_lms_substrings(text, sa, lms_positions)
    suffix_order = (
        substring_order
        if reduced_text.max() == len(reduced_text) - 1
        else build_suffix_array(reduced_text)
    )
    return _induced_sort(text, is_s_type, lms_positions[suffix_order])


def permuted_lcp_array(text: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return, for each position of a byte array, the LCP length of its suffix and the preceding suffix in ``sa``.

    If both suffixes are preceded by the same byte, the value is reducible: one less than at the previous position. Only
    irreducible positions are compared, in 8-byte words, with more words per pass as fewer comparisons remain active.
    """
    size = len(text)
    phi = np.empty(size, np.intp)
    phi[sa] = np.append(size, sa[:-1])
    is_reducible = (np.roll(text, 1) == text[phi - 1]) & (phi > 0) & (phi < size)
    is_reducible[:1] = False

    words = sliding_uint64_view(np.append(text, np.zeros(8, np.uint8)))
    match_ends = np.zeros(size, np.intp)
    starts = np.flatnonzero(~is_reducible)
    left, right, num_words = starts, phi[starts], 1
    while len(starts):
        offsets = np.arange(0, 8 * num_words, 8)[:, None]
        diff_bits = (
            words[np.minimum(left + offsets, size)]
            ^ words[np.minimum(right + offsets, size)]
        )
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        match_lengths = np.where(diff_bits, offsets + equal_bytes, 8 * num_words).min(
            axis=0
        )
        step = np.minimum(match_lengths, size - np.maximum(left, right))
        match_ends[starts] = left + step
        active = np.flatnonzero(step == 8 * num_words)
        starts = starts[active]
        left = left[active] + 8 * num_words
        right = right[active] + 8 * num_words
        num_words = _WORD_BATCH_SIZE // (len(starts) + 1) + 1
    return np.maximum.accumulate(match_ends) - np.arange(size)


def sliding_uint64_view(text: np.ndarray) -> np.ndarray:
    """Return a view of a byte array whose element ``i`` is the little-endian uint64 starting at byte ``i``."""
    return np.ndarray(len(text) - 7, "<u8", text, strides=1)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). Each run of equal symbols takes the type of its last one."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    run_is_s_type = np.append(text[run_ends] < text[run_ends + 1], False)
    return np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the LMS suffixes: L-type left to right, then S-type right to left."""
    counts = np.bincount(text)
    bucket_ends = np.cumsum(counts)
    s_type_counts = np.bincount(text[is_s_type], minlength=len(counts))
    sub_bucket_sizes = np.column_stack([counts - s_type_counts, s_type_counts]).ravel()
    is_l_type_slot = np.repeat(np.tile([True, False], len(counts)), sub_bucket_sizes)

    # Slots that stay empty hold suffix 0, which has no predecessor and so induces nothing.
    sa = np.where(is_l_type_slot, _PENDING, 0)
    _append_to_buckets(sa[::-1], len(text) - bucket_ends, text, lms_positions[::-1])
    heads = bucket_ends - counts
    _append_to_buckets(sa, heads, text, np.array([len(text) - 1]))
    _scan(sa, heads, text, np.append(False, ~is_s_type[:-1]))
    sa[~is_l_type_slot] = _PENDING
    _scan(sa[::-1], len(text) - bucket_ends, text, np.append(False, is_s_type[:-1]))
    return sa


def _scan(
    sa: np.ndarray, heads: np.ndarray, text: np.ndarray, induce_mask: np.ndarray
) -> None:
    """Scan ``sa`` and, for each suffix flagged in ``induce_mask``, append its predecessor to the matching bucket.

    All slots before the next pending one are final, so they can be processed as one vectorized batch.
    """
    sa_view, heads_view, text_view, mask_view = map(
        memoryview, (sa, heads, text, induce_mask)
    )
    pos = num_ready = 0
    while pos < len(sa):
        window = sa[pos : pos + 4 * num_ready + 1024]
        min_index = int(window.argmin())
        num_ready = min_index if window[min_index] == _PENDING else len(window)
        if num_ready >= _MIN_VECTORIZED_SUFFIXES:
            _append_to_buckets(
                sa, heads, text, window[:num_ready][induce_mask[window[:num_ready]]] - 1
            )
            pos += num_ready
            continue
        for suffix in sa_view[pos : pos + _SLOTS_PER_LOOP]:
            if mask_view[suffix]:
                symbol = text_view[suffix - 1]
                sa_view[heads_view[symbol]] = suffix - 1
                heads_view[symbol] += 1
        pos += _SLOTS_PER_LOOP


def _append_to_buckets(
    sa: np.ndarray, heads: np.ndarray, text: np.ndarray, suffixes: np.ndarray
) -> None:
    """Write ``suffixes`` to the buckets of their first symbols, preserving input order, and advance ``heads``."""
    if not len(suffixes):
        return
    symbols = text[suffixes]
    symbol_order = symbols.argsort(kind="stable")
    symbols = symbols[symbol_order]
    bounds = np.concatenate(
        [[0], (symbols[1:] != symbols[:-1]).nonzero()[0] + 1, [len(symbols)]]
    )
    buckets = symbols[bounds[:-1]]
    counts = bounds[1:] - bounds[:-1]
    sa[(heads[buckets] - bounds[:-1]).repeat(counts) + np.arange(len(symbols))] = (
        suffixes[symbol_order]
    )
    heads[buckets] += counts


def _rank_lms_substrings(
    text: np.ndarray, sa: np.ndarray, lms_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted order of the LMS substrings and the reduced text, which holds their ranks in text order."""
    lms_index = np.full(len(text), -1, np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))
    substring_order = lms_index[sa]
    substring_order = substring_order[substring_order >= 0]
    # The last substring contains the sentinel and is unique. Giving it length zero ensures it never compares equal.
    starts = lms_positions[substring_order]
    lengths = np.append(np.diff(lms_positions) + 1, 0)[substring_order]

    differs = lengths[1:] != lengths[:-1]
    if len(pairs := np.flatnonzero(~differs)):
        pair_lengths = lengths[pairs]
        offsets = np.cumsum(pair_lengths) - pair_lengths
        left = np.repeat(starts[pairs] - offsets, pair_lengths) + np.arange(
            pair_lengths.sum()
        )
        right = left + np.repeat(starts[pairs + 1] - starts[pairs], pair_lengths)
        differs[pairs] = np.logical_or.reduceat(text[left] != text[right], offsets)
    ranks = np.append(0, np.cumsum(differs))
    reduced_text = np.empty(len(lms_positions), np.min_scalar_type(ranks[-1]))
    reduced_text[substring_order] = ranks
    return substring_order, reduced_text
