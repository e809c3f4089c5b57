-- Per tagged comment: the majority of the reviewers' latest normalised votes.
WITH tags AS (
  SELECT comment_id, reviewer, tagged_at, regexp_replace(lower(trim(tag)), ' +', '_', 'g') AS tag
  FROM comment_tags
),
votes AS (
  SELECT comment_id, reviewer, tag
  FROM (SELECT *, row_number() OVER (PARTITION BY comment_id, reviewer ORDER BY tagged_at DESC, tag) AS rn FROM tags)
  WHERE rn = 1
),
per_tag AS (SELECT comment_id, tag, count(*) AS votes FROM votes GROUP BY comment_id, tag),
ranked AS (
  SELECT *, sum(votes) OVER (PARTITION BY comment_id) AS voters,
         row_number() OVER (PARTITION BY comment_id ORDER BY votes DESC, tag) AS rn
  FROM per_tag
)
SELECT comment_id, tag, CAST(voters AS BIGINT) AS voters, CAST(votes AS BIGINT) AS votes, votes / voters AS agreement
FROM ranked
WHERE rn = 1
