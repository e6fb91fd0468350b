-- Distinct replies that landed more than 24 hours after they were taken.
SELECT DISTINCT 'controller' AS source, reply_id, fetched_at AS taken_at, landed_at,
       (epoch_us(landed_at) - epoch_us(fetched_at)) / 3600000000.0 AS delay_hours
FROM controller_replies
WHERE (epoch_us(landed_at) - epoch_us(fetched_at)) / 3600000000.0 > 24
UNION ALL
SELECT DISTINCT 'ap', reply_id, polled_at, landed_at,
       (epoch_us(landed_at) - epoch_us(polled_at)) / 3600000000.0
FROM ap_replies
WHERE (epoch_us(landed_at) - epoch_us(polled_at)) / 3600000000.0 > 24
