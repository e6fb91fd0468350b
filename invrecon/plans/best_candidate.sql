-- The best candidate per switch label, how many types score 100, and whether the best is sure.
-- Score: round-half-even(100 * best LCS of the shorter string against equal-length windows of the
-- longer one / its length), by the bit-parallel LCS recurrence; null or empty scores 0.
WITH replies AS (SELECT DISTINCT ON (reply_id) reply_id, response FROM controller_replies),
entries AS (SELECT unnest(response) AS e FROM replies),
labels AS (
    SELECT DISTINCT e.platformId AS label FROM entries
    WHERE e.family = 'Switches and Hubs' AND e.platformId IS NOT NULL
),
pairs AS (
    SELECT l.label, t.id AS device_type_id, t.model, t.part_number, l.label AS a, t.part_number AS b
    FROM labels l CROSS JOIN device_types t
),
oriented AS (
    SELECT *, CASE WHEN length(a) <= length(b) THEN a ELSE b END AS s,
              CASE WHEN length(a) <= length(b) THEN b ELSE a END AS l,
              least(length(a), length(b)) AS m, greatest(length(a), length(b)) AS n
    FROM pairs
),
scored AS (
    SELECT *,
           CASE WHEN a IS NULL OR b IS NULL OR m = 0 THEN 0 ELSE coalesce(CAST(round_even(
               100.0 * list_max(list_transform(range(0, n - m + 1), lambda w:
                   m - bit_count(list_reduce(
                       list_transform(range(0, m), lambda k:
                           list_sum(list_transform(range(0, m), lambda i:
                               CASE WHEN substr(s, i + 1, 1) = substr(l, w + k + 1, 1)
                                    THEN (1::BIGINT << i) ELSE 0::BIGINT END))),
                       lambda v, p: ((v + (v & p)) | (v - (v & p))) & ((1::BIGINT << m) - 1),
                       (1::BIGINT << m) - 1)))) / nullif(m, 0), 0) AS INTEGER), 0) END AS score,
           coalesce(m > 0 AND (contains(a, b) OR contains(b, a)), false) AS contains,
           coalesce(m > 0 AND a = b, false) AS is_equal
    FROM oriented
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY label ORDER BY score DESC, model, device_type_id) AS INTEGER) AS rank
    FROM scored
)
SELECT label, first(device_type_id ORDER BY rank) AS device_type_id, first(score ORDER BY rank) AS score,
       count(*) FILTER (WHERE score = 100) AS n_perfect, max(score) = 100 AS sure
FROM ranked GROUP BY label
