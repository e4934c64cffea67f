-- uses: masked_texts
-- Exempt links get U+FFFB after their colon, and all other runs of links are wrapped.
WITH cut AS (
    SELECT *,
           string_split(
               regexp_replace(
                   masked, '(?i)[\n\r\x{2028}\x{2029}]|drafts\]\]', '\0' || chr(65530), 'g'
               ),
               chr(65530)
           ) AS stretches
    FROM masked_texts
), marked AS (
    SELECT *,
           array_to_string(list_transform(stretches, lambda stretch: CASE
               WHEN regexp_matches(stretch, '(?i)drafts\]\]$')
               THEN regexp_replace(stretch, '(?i)\[\[Category:', '\0' || chr(65531), 'g')
               ELSE regexp_replace(
                   stretch, '(?i)(\[\[Category:)(draft)', '\1' || chr(65531) || '\2', 'g'
               )
           END), '') AS text
    FROM cut
), wrapped AS (
    SELECT *,
           regexp_replace(
               text,
               '(?i)(?:\[\[Category:[^\]\x{FFFB}][^\]]*\]\]\n?)+',
               '{{Draft categories|' || chr(10) || '\0}}' || chr(10),
               'g'
           ).replace(chr(65531), '').string_split(chr(65532)) AS pieces
    FROM marked
)
SELECT old_text,
       if(nested, old_text, array_to_string(
           list_transform(list_zip(pieces, spans), lambda pair: concat(pair[1], pair[2])), ''
       )) AS new_text
FROM wrapped
