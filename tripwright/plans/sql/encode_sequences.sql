-- Each message's first 60 whitespace tokens mapped case-sensitively to
-- vocabulary ids (0 when unknown), padded with zeros to 60.
WITH vocab AS ({build_vocabulary}),
tok AS (
  SELECT message_id, list_filter(regexp_split_to_array(COALESCE(sms, ''), '\s+'), lambda x: x <> '')[1:60] AS toks
  FROM sms_messages
), pos AS (
  SELECT message_id, unnest(toks) AS token, generate_subscripts(toks, 1) AS i FROM tok
), mapped AS (
  SELECT p.message_id, p.i, COALESCE(v.term_id, 0) AS id
  FROM pos p LEFT JOIN vocab v ON v.term = p.token
), agg AS (
  SELECT message_id, list(id ORDER BY i) AS ids FROM mapped GROUP BY message_id
)
SELECT t.message_id,
       CAST(list_concat(COALESCE(a.ids, []), list_transform(range(60 - len(COALESCE(a.ids, []))), lambda x: 0)) AS INTEGER[]) AS ids
FROM tok t LEFT JOIN agg a USING (message_id)
