-- The nearest allowed value for each refused label. DuckDB's edit distance counts bytes, so both texts are first
-- spelled with one ASCII character per distinct code point.
WITH refused AS (
    SELECT t.feed_id, t.rule, t.label, t.allowed, count(*) AS issue_count
    FROM throughput_label_issues i
    JOIN tested_labels t ON (t.delivery_id, t.row_no, t.rule) = (i.delivery_id, i.row_number, i.rule)
    WHERE t.label <> ''
    GROUP BY ALL
), spelled AS (
    SELECT feed_id, rule, label, suggestion, string_split(lower(label), '') AS given,
           string_split(lower(suggestion), '') AS wanted, list_distinct(given || wanted) AS alphabet
    FROM refused, unnest(allowed) options(suggestion)
), nearest AS (
    SELECT *, levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN given], ''),
                          array_to_string([chr(list_position(alphabet, c)) FOR c IN wanted], ''))::INT AS distance
    FROM spelled
    QUALIFY row_number() OVER (PARTITION BY feed_id, rule, label ORDER BY distance, suggestion) = 1 AND distance <= 2
)
SELECT feed_id, rule, label, issue_count, suggestion, distance
FROM refused LEFT JOIN nearest USING (feed_id, rule, label)
