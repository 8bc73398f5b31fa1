-- Rows, nulls, blanks, exact distinct values and length range per string column of the flat tables.
WITH cells AS (
  SELECT 'customers' AS table_name, 'customer_name' AS column_name, customer_name AS v FROM customers
  UNION ALL SELECT 'customers' AS table_name, 'contact_email' AS column_name, contact_email AS v FROM customers
  UNION ALL SELECT 'employees' AS table_name, 'full_name' AS column_name, full_name AS v FROM employees
  UNION ALL SELECT 'employees' AS table_name, 'work_email' AS column_name, work_email AS v FROM employees
  UNION ALL SELECT 'employees' AS table_name, 'personal_mail' AS column_name, personal_mail AS v FROM employees
  UNION ALL SELECT 'employees' AS table_name, 'department' AS column_name, department AS v FROM employees
  UNION ALL SELECT 'articles' AS table_name, 'title' AS column_name, title AS v FROM articles
  UNION ALL SELECT 'articles' AS table_name, 'author_name' AS column_name, author_name AS v FROM articles
  UNION ALL SELECT 'articles' AS table_name, 'content' AS column_name, content AS v FROM articles
  UNION ALL SELECT 'articles' AS table_name, 'reviewer_email' AS column_name, reviewer_email AS v FROM articles
  UNION ALL SELECT 'support_tickets' AS table_name, 'ticket_subject' AS column_name, ticket_subject AS v FROM support_tickets
  UNION ALL SELECT 'support_tickets' AS table_name, 'requester_nome' AS column_name, requester_nome AS v FROM support_tickets
  UNION ALL SELECT 'support_tickets' AS table_name, 'requester_correio' AS column_name, requester_correio AS v FROM support_tickets
  UNION ALL SELECT 'support_tickets' AS table_name, 'assigned_to_person' AS column_name, assigned_to_person AS v FROM support_tickets
  UNION ALL SELECT 'support_tickets' AS table_name, 'description' AS column_name, description AS v FROM support_tickets
  UNION ALL SELECT 'support_tickets' AS table_name, 'status' AS column_name, status AS v FROM support_tickets
  UNION ALL SELECT 'projects' AS table_name, 'project_name' AS column_name, project_name AS v FROM projects
  UNION ALL SELECT 'projects' AS table_name, 'owner_nombre' AS column_name, owner_nombre AS v FROM projects
  UNION ALL SELECT 'projects' AS table_name, 'collaborator_emails' AS column_name, collaborator_emails AS v FROM projects
  UNION ALL SELECT 'projects' AS table_name, 'notes' AS column_name, notes AS v FROM projects
  UNION ALL SELECT 'contacts' AS table_name, 'pessoa' AS column_name, pessoa AS v FROM contacts
  UNION ALL SELECT 'contacts' AS table_name, 'mail' AS column_name, mail AS v FROM contacts
  UNION ALL SELECT 'contacts' AS table_name, 'telefone' AS column_name, telefone AS v FROM contacts
  UNION ALL SELECT 'contacts' AS table_name, 'observacoes' AS column_name, observacoes AS v FROM contacts
  UNION ALL SELECT 'reviews' AS table_name, 'product_name' AS column_name, product_name AS v FROM reviews
  UNION ALL SELECT 'reviews' AS table_name, 'reviewer' AS column_name, reviewer AS v FROM reviews
  UNION ALL SELECT 'reviews' AS table_name, 'review_text' AS column_name, review_text AS v FROM reviews
  UNION ALL SELECT 'reviews' AS table_name, 'reviewer_contact' AS column_name, reviewer_contact AS v FROM reviews
)
SELECT table_name, column_name,
       count(*) AS rows,
       count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE v IS NOT NULL AND regexp_full_match(v, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(DISTINCT v) AS distinct_values,
       CAST(min(length(v)) AS INTEGER) AS min_length,
       CAST(max(length(v)) AS INTEGER) AS max_length
FROM cells
GROUP BY table_name, column_name
