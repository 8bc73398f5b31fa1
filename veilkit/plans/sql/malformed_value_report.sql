-- Null, pass-through and replaceable cells of the known person columns.
SELECT 'customers' AS table_name, 'customer_name' AS column_name, 'name' AS pii_type,
       count(*) FILTER (WHERE customer_name IS NULL) AS nulls,
       count(*) FILTER (WHERE customer_name IS NOT NULL AND regexp_full_match(customer_name, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS passthrough,
       count(*) FILTER (WHERE customer_name IS NOT NULL AND NOT (regexp_full_match(customer_name, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS replaceable
FROM customers
UNION ALL
SELECT 'employees' AS table_name, 'full_name' AS column_name, 'name' AS pii_type,
       count(*) FILTER (WHERE full_name IS NULL) AS nulls,
       count(*) FILTER (WHERE full_name IS NOT NULL AND regexp_full_match(full_name, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS passthrough,
       count(*) FILTER (WHERE full_name IS NOT NULL AND NOT (regexp_full_match(full_name, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS replaceable
FROM employees
UNION ALL
SELECT 'support_tickets' AS table_name, 'requester_nome' AS column_name, 'name' AS pii_type,
       count(*) FILTER (WHERE requester_nome IS NULL) AS nulls,
       count(*) FILTER (WHERE requester_nome IS NOT NULL AND regexp_full_match(requester_nome, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS passthrough,
       count(*) FILTER (WHERE requester_nome IS NOT NULL AND NOT (regexp_full_match(requester_nome, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS replaceable
FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'assigned_to_person' AS column_name, 'name' AS pii_type,
       count(*) FILTER (WHERE assigned_to_person IS NULL) AS nulls,
       count(*) FILTER (WHERE assigned_to_person IS NOT NULL AND regexp_full_match(assigned_to_person, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS passthrough,
       count(*) FILTER (WHERE assigned_to_person IS NOT NULL AND NOT (regexp_full_match(assigned_to_person, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS replaceable
FROM support_tickets
UNION ALL
SELECT 'contacts' AS table_name, 'pessoa' AS column_name, 'name' AS pii_type,
       count(*) FILTER (WHERE pessoa IS NULL) AS nulls,
       count(*) FILTER (WHERE pessoa IS NOT NULL AND regexp_full_match(pessoa, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS passthrough,
       count(*) FILTER (WHERE pessoa IS NOT NULL AND NOT (regexp_full_match(pessoa, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS replaceable
FROM contacts
UNION ALL
SELECT 'reviews' AS table_name, 'reviewer' AS column_name, 'name' AS pii_type,
       count(*) FILTER (WHERE reviewer IS NULL) AS nulls,
       count(*) FILTER (WHERE reviewer IS NOT NULL AND regexp_full_match(reviewer, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS passthrough,
       count(*) FILTER (WHERE reviewer IS NOT NULL AND NOT (regexp_full_match(reviewer, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS replaceable
FROM reviews
UNION ALL
SELECT 'customers' AS table_name, 'contact_email' AS column_name, 'email' AS pii_type,
       count(*) FILTER (WHERE contact_email IS NULL) AS nulls,
       count(*) FILTER (WHERE contact_email IS NOT NULL AND NOT contains(contact_email, '@')) AS passthrough,
       count(*) FILTER (WHERE contact_email IS NOT NULL AND NOT (NOT contains(contact_email, '@'))) AS replaceable
FROM customers
UNION ALL
SELECT 'employees' AS table_name, 'work_email' AS column_name, 'email' AS pii_type,
       count(*) FILTER (WHERE work_email IS NULL) AS nulls,
       count(*) FILTER (WHERE work_email IS NOT NULL AND NOT contains(work_email, '@')) AS passthrough,
       count(*) FILTER (WHERE work_email IS NOT NULL AND NOT (NOT contains(work_email, '@'))) AS replaceable
FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'personal_mail' AS column_name, 'email' AS pii_type,
       count(*) FILTER (WHERE personal_mail IS NULL) AS nulls,
       count(*) FILTER (WHERE personal_mail IS NOT NULL AND NOT contains(personal_mail, '@')) AS passthrough,
       count(*) FILTER (WHERE personal_mail IS NOT NULL AND NOT (NOT contains(personal_mail, '@'))) AS replaceable
FROM employees
UNION ALL
SELECT 'support_tickets' AS table_name, 'requester_correio' AS column_name, 'email' AS pii_type,
       count(*) FILTER (WHERE requester_correio IS NULL) AS nulls,
       count(*) FILTER (WHERE requester_correio IS NOT NULL AND NOT contains(requester_correio, '@')) AS passthrough,
       count(*) FILTER (WHERE requester_correio IS NOT NULL AND NOT (NOT contains(requester_correio, '@'))) AS replaceable
FROM support_tickets
UNION ALL
SELECT 'contacts' AS table_name, 'mail' AS column_name, 'email' AS pii_type,
       count(*) FILTER (WHERE mail IS NULL) AS nulls,
       count(*) FILTER (WHERE mail IS NOT NULL AND NOT contains(mail, '@')) AS passthrough,
       count(*) FILTER (WHERE mail IS NOT NULL AND NOT (NOT contains(mail, '@'))) AS replaceable
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'telefone' AS column_name, 'phone' AS pii_type,
       count(*) FILTER (WHERE telefone IS NULL) AS nulls,
       count(*) FILTER (WHERE telefone IS NOT NULL AND length(regexp_replace(regexp_replace(telefone, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[^0-9]', '', 'g')) < 8) AS passthrough,
       count(*) FILTER (WHERE telefone IS NOT NULL AND NOT (length(regexp_replace(regexp_replace(telefone, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[^0-9]', '', 'g')) < 8)) AS replaceable
FROM contacts
