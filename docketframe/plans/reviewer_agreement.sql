-- Per reviewer pair: comments both voted on, and how many of those votes agree.
WITH tags AS (
  SELECT comment_id, reviewer, tagged_at, regexp_replace(lower(trim(tag)), ' +', '_', 'g') AS tag
  FROM comment_tags
),
votes AS (
  SELECT comment_id, reviewer, tag
  FROM (SELECT *, row_number() OVER (PARTITION BY comment_id, reviewer ORDER BY tagged_at DESC, tag) AS rn FROM tags)
  WHERE rn = 1
)
SELECT a.reviewer AS reviewer_a, b.reviewer AS reviewer_b,
       CAST(count(*) AS BIGINT) AS shared,
       CAST(count(*) FILTER (WHERE a.tag = b.tag) AS BIGINT) AS agreed,
       count(*) FILTER (WHERE a.tag = b.tag) / count(*) AS rate
FROM votes a JOIN votes b ON a.comment_id = b.comment_id AND a.reviewer < b.reviewer
GROUP BY a.reviewer, b.reviewer
