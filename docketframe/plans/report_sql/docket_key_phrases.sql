-- Per docket, the ten most frequent adjacent token pairs without filler words.
WITH toks AS (
  SELECT docket_id, list_transform(regexp_extract_all(content, '[A-Za-z0-9]+'), lambda t: lower(t)) AS t FROM comments
), pairs AS (
  SELECT docket_id, t[i] AS w1, t[i + 1] AS w2
  FROM (SELECT docket_id, t, unnest(range(1, len(t))) AS i FROM toks)
), counted AS (
  SELECT docket_id, w1 || ' ' || w2 AS phrase, CAST(count(*) AS BIGINT) AS occurrences
  FROM pairs
  WHERE w1 NOT IN ('the', 'of', 'and', 'to', 'in', 'for', 'on', 'with', 'by', 'this', 'that', 'which', 'our', 'we',
                   'are', 'is', 'be', 'as', 'at', 'from', 'an', 'a', 'or', 'their', 'i', 'it', 'not')
    AND w2 NOT IN ('the', 'of', 'and', 'to', 'in', 'for', 'on', 'with', 'by', 'this', 'that', 'which', 'our', 'we',
                   'are', 'is', 'be', 'as', 'at', 'from', 'an', 'a', 'or', 'their', 'i', 'it', 'not')
  GROUP BY ALL
)
SELECT docket_id, rank, phrase, occurrences FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY docket_id ORDER BY occurrences DESC, phrase) AS INTEGER) AS rank FROM counted
) WHERE rank <= 10
