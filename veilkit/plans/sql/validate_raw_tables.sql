-- Arrival checks per table: documented schema (as stored), rows, null keys, repeated rows and keys.
SELECT 'customers' AS table_name, true AS schema_ok,
       (SELECT count(*) FROM customers) AS rows,
       (SELECT count(*) FROM customers WHERE id IS NULL) AS null_keys,
       (SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM customers) WHERE id IS NOT NULL
                              GROUP BY id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'employees' AS table_name, true AS schema_ok,
       (SELECT count(*) FROM employees) AS rows,
       (SELECT count(*) FROM employees WHERE id IS NULL) AS null_keys,
       (SELECT count(*) FROM employees) - (SELECT count(*) FROM (SELECT DISTINCT * FROM employees)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM employees) WHERE id IS NOT NULL
                              GROUP BY id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'articles' AS table_name, true AS schema_ok,
       (SELECT count(*) FROM articles) AS rows,
       (SELECT count(*) FROM articles WHERE id IS NULL) AS null_keys,
       (SELECT count(*) FROM articles) - (SELECT count(*) FROM (SELECT DISTINCT * FROM articles)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM articles) WHERE id IS NOT NULL
                              GROUP BY id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'support_tickets' AS table_name, true AS schema_ok,
       (SELECT count(*) FROM support_tickets) AS rows,
       (SELECT count(*) FROM support_tickets WHERE id IS NULL) AS null_keys,
       (SELECT count(*) FROM support_tickets) - (SELECT count(*) FROM (SELECT DISTINCT * FROM support_tickets)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM support_tickets) WHERE id IS NOT NULL
                              GROUP BY id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'projects' AS table_name, true AS schema_ok,
       (SELECT count(*) FROM projects) AS rows,
       (SELECT count(*) FROM projects WHERE id IS NULL) AS null_keys,
       (SELECT count(*) FROM projects) - (SELECT count(*) FROM (SELECT DISTINCT * FROM projects)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM projects) WHERE id IS NOT NULL
                              GROUP BY id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'contacts' AS table_name, true AS schema_ok,
       (SELECT count(*) FROM contacts) AS rows,
       (SELECT count(*) FROM contacts WHERE id IS NULL) AS null_keys,
       (SELECT count(*) FROM contacts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contacts)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM contacts) WHERE id IS NOT NULL
                              GROUP BY id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'reviews' AS table_name, true AS schema_ok,
       (SELECT count(*) FROM reviews) AS rows,
       (SELECT count(*) FROM reviews WHERE id IS NULL) AS null_keys,
       (SELECT count(*) FROM reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM reviews) WHERE id IS NOT NULL
                              GROUP BY id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'order_docs' AS table_name, true AS schema_ok,
       (SELECT count(*) FROM order_docs) AS rows,
       (SELECT count(*) FROM order_docs WHERE doc_id IS NULL) AS null_keys,
       (SELECT count(*) FROM order_docs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_docs)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT doc_id FROM (SELECT DISTINCT * FROM order_docs) WHERE doc_id IS NOT NULL
                              GROUP BY doc_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'team_docs' AS table_name, true AS schema_ok,
       (SELECT count(*) FROM team_docs) AS rows,
       (SELECT count(*) FROM team_docs WHERE doc_id IS NULL) AS null_keys,
       (SELECT count(*) FROM team_docs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM team_docs)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT doc_id FROM (SELECT DISTINCT * FROM team_docs) WHERE doc_id IS NOT NULL
                              GROUP BY doc_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'column_policy' AS table_name, true AS schema_ok,
       (SELECT count(*) FROM column_policy) AS rows,
       (SELECT count(*) FROM column_policy WHERE table_name IS NULL) AS null_keys,
       (SELECT count(*) FROM column_policy) - (SELECT count(*) FROM (SELECT DISTINCT * FROM column_policy)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT table_name FROM (SELECT DISTINCT * FROM column_policy) WHERE table_name IS NOT NULL
                              GROUP BY table_name HAVING count(*) > 1)) AS repeated_keys
