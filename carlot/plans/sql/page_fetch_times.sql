SELECT page_id,
       timezone('Australia/Sydney', fetched_at) AS fetched_local,
       CAST(floor(epoch_us(fetched_at) / 1000000) AS BIGINT) AS fetched_epoch_s,
       to_timestamp(floor((epoch_us(fetched_at) + 43200000000) / 86400000000) * 86400) AS fetched_rounded
FROM result_pages
