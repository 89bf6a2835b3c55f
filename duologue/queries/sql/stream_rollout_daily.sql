-- uses: served
SELECT
    make_timestamp(epoch_us(published_at))::date AS published_day,
    object_group,
    count(*) AS objects,
    coalesce(sum(size_bytes), 0)::bigint AS total_bytes,
    count(DISTINCT file_id) AS recordings
FROM served
GROUP BY ALL
