-- Row count of every data table.
SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'employees' AS table_name, count(*) AS row_count FROM employees
UNION ALL SELECT 'articles' AS table_name, count(*) AS row_count FROM articles
UNION ALL SELECT 'support_tickets' AS table_name, count(*) AS row_count FROM support_tickets
UNION ALL SELECT 'projects' AS table_name, count(*) AS row_count FROM projects
UNION ALL SELECT 'contacts' AS table_name, count(*) AS row_count FROM contacts
UNION ALL SELECT 'reviews' AS table_name, count(*) AS row_count FROM reviews
UNION ALL SELECT 'order_docs' AS table_name, count(*) AS row_count FROM order_docs
UNION ALL SELECT 'team_docs' AS table_name, count(*) AS row_count FROM team_docs
