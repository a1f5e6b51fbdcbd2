-- Committed plus uncommitted volume against total throughput.
SELECT feed_id, date, capacity_basis_original, total_throughput_m3_d,
       committed_volume_m3_d + uncommitted_volume_m3_d AS split_m3_d,
       round(split_m3_d - total_throughput_m3_d, 3) + 0 AS difference_m3_d, abs(difference_m3_d) > 100 AS warning
FROM unstamped_capacity_monthly
WHERE committed_volume_m3_d IS NOT NULL AND uncommitted_volume_m3_d IS NOT NULL
