-- Phone values per source and layout family.
WITH src AS (
  SELECT 'contacts.telefone' AS source, telefone AS value FROM contacts
  UNION ALL SELECT 'reviews.reviewer_contact', reviewer_contact FROM reviews WHERE NOT contains(reviewer_contact, '@')
  UNION ALL SELECT 'order_docs.customer.info.phone', customer.info.phone FROM order_docs
  UNION ALL SELECT 'order_docs.shipping.phone', shipping.phone FROM order_docs
), t AS (
  SELECT source, regexp_replace(value, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t FROM src WHERE value IS NOT NULL
), l AS (
  SELECT source, t,
    CASE WHEN t = '' THEN 'empty'
         WHEN length(regexp_replace(t, '[^0-9]', '', 'g')) < 8 THEN 'short'
         WHEN starts_with(t, '+') AND contains(t, ' ') THEN 'plus_space'
         WHEN starts_with(t, '+') AND contains(t, '-') THEN 'plus_hyphen'
         WHEN starts_with(t, '+') THEN 'plus_bare'
         WHEN contains(t, ' ') THEN 'space'
         WHEN contains(t, '-') THEN 'hyphen'
         ELSE 'bare' END AS layout
  FROM t
)
SELECT source, layout, count(*) AS "values", count(DISTINCT t) AS distinct_values
FROM l GROUP BY source, layout
