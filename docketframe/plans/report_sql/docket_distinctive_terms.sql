-- Per docket (all its comments as one document), the ten terms with the highest tf-idf.
WITH terms AS (
  SELECT docket_id, unnest(list_transform(regexp_extract_all(content, '[A-Za-z0-9]+'), lambda t: lower(t))) AS term FROM comments
), tf AS (
  SELECT docket_id, term, count(*) AS tf FROM terms GROUP BY ALL
), df AS (
  SELECT term, count(*) AS df FROM tf GROUP BY term
), scored AS (
  SELECT tf.docket_id, tf.term, tf.tf * ln((SELECT count(DISTINCT docket_id) FROM comments) / df.df) AS score
  FROM tf JOIN df ON df.term = tf.term
)
SELECT docket_id, rank, term, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY docket_id ORDER BY score DESC, term) AS INTEGER) AS rank FROM scored WHERE score > 0
) WHERE rank <= 10
