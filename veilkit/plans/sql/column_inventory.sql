-- Every top-level column of the nine data tables with its type, free-text flag and non-null count.
SELECT 'customers' AS table_name, 'id' AS column_name, 1 AS ordinal, 'bigint' AS data_type, false AS is_free_text, (SELECT count(id) FROM customers) AS non_null_count
UNION ALL SELECT 'customers' AS table_name, 'customer_name' AS column_name, 2 AS ordinal, 'string' AS data_type, false AS is_free_text, (SELECT count(customer_name) FROM customers) AS non_null_count
UNION ALL SELECT 'customers' AS table_name, 'contact_email' AS column_name, 3 AS ordinal, 'string' AS data_type, false AS is_free_text, (SELECT count(contact_email) FROM customers) AS non_null_count
UNION ALL SELECT 'customers' AS table_name, 'created_at' AS column_name, 4 AS ordinal, 'timestamp_ntz' AS data_type, false AS is_free_text, (SELECT count(created_at) FROM customers) AS non_null_count
UNION ALL SELECT 'employees' AS table_name, 'id' AS column_name, 1 AS ordinal, 'bigint' AS data_type, false AS is_free_text, (SELECT count(id) FROM employees) AS non_null_count
UNION ALL SELECT 'employees' AS table_name, 'full_name' AS column_name, 2 AS ordinal, 'string' AS data_type, false AS is_free_text, (SELECT count(full_name) FROM employees) AS non_null_count
UNION ALL SELECT 'employees' AS table_name, 'work_email' AS column_name, 3 AS ordinal, 'string' AS data_type, false AS is_free_text, (SELECT count(work_email) FROM employees) AS non_null_count
UNION ALL SELECT 'employees' AS table_name, 'personal_mail' AS column_name, 4 AS ordinal, 'string' AS data_type, false AS is_free_text, (SELECT count(personal_mail) FROM employees) AS non_null_count
UNION ALL SELECT 'employees' AS table_name, 'department' AS column_name, 5 AS ordinal, 'string' AS data_type, false AS is_free_text, (SELECT count(department) FROM employees) AS non_null_count
UNION ALL SELECT 'employees' AS table_name, 'created_at' AS column_name, 6 AS ordinal, 'timestamp_ntz' AS data_type, false AS is_free_text, (SELECT count(created_at) FROM employees) AS non_null_count
UNION ALL SELECT 'articles' AS table_name, 'id' AS column_name, 1 AS ordinal, 'bigint' AS data_type, false AS is_free_text, (SELECT count(id) FROM articles) AS non_null_count
UNION ALL SELECT 'articles' AS table_name, 'title' AS column_name, 2 AS ordinal, 'string' AS data_type, false AS is_free_text, (SELECT count(title) FROM articles) AS non_null_count
UNION ALL SELECT 'articles' AS table_name, 'author_name' AS column_name, 3 AS ordinal, 'string' AS data_type, false AS is_free_text, (SELECT count(author_name) FROM articles) AS non_null_count
UNION ALL SELECT 'articles' AS table_name, 'content' AS column_name, 4 AS ordinal, 'string' AS data_type, true AS is_free_text, (SELECT count(content) FROM articles) AS non_null_count
UNION ALL SELECT 'articles' AS table_name, 'reviewer_email' AS column_name, 5 AS ordinal, 'string' AS data_type, false AS is_free_text, (SELECT count(reviewer_email) FROM articles) AS non_null_count
UNION ALL SELECT 'articles' AS table_name, 'published_at' AS column_name, 6 AS ordinal, 'timestamp_ntz' AS data_type, false AS is_free_text, (SELECT count(published_at) FROM articles) AS non_null_count
UNION ALL SELECT 'support_tickets' AS table_name, 'id' AS column_name, 1 AS ordinal, 'bigint' AS data_type, false AS is_free_text, (SELECT count(id) FROM support_tickets) AS non_null_count
UNION ALL SELECT 'support_tickets' AS table_name, 'ticket_subject' AS column_name, 2 AS ordinal, 'string' AS data_type, false AS is_free_text, (SELECT count(ticket_subject) FROM support_tickets) AS non_null_count
UNION ALL SELECT 'support_tickets' AS table_name, 'requester_nome' AS column_name, 3 AS ordinal, 'string' AS data_type, false AS is_free_text, (SELECT count(requester_nome) FROM support_tickets) AS non_null_count
UNION ALL SELECT 'support_tickets' AS table_name, 'requester_correio' AS column_name, 4 AS ordinal, 'string' AS data_type, false AS is_free_text, (SELECT count(requester_correio) FROM support_tickets) AS non_null_count
UNION ALL SELECT 'support_tickets' AS table_name, 'assigned_to_person' AS column_name, 5 AS ordinal, 'string' AS data_type, false AS is_free_text, (SELECT count(assigned_to_person) FROM support_tickets) AS non_null_count
UNION ALL SELECT 'support_tickets' AS table_name, 'description' AS column_name, 6 AS ordinal, 'string' AS data_type, true AS is_free_text, (SELECT count(description) FROM support_tickets) AS non_null_count
UNION ALL SELECT 'support_tickets' AS table_name, 'status' AS column_name, 7 AS ordinal, 'string' AS data_type, false AS is_free_text, (SELECT count(status) FROM support_tickets) AS non_null_count
UNION ALL SELECT 'support_tickets' AS table_name, 'created_at' AS column_name, 8 AS ordinal, 'timestamp_ntz' AS data_type, false AS is_free_text, (SELECT count(created_at) FROM support_tickets) AS non_null_count
UNION ALL SELECT 'support_tickets' AS table_name, 'updated_at' AS column_name, 9 AS ordinal, 'timestamp_ntz' AS data_type, false AS is_free_text, (SELECT count(updated_at) FROM support_tickets) AS non_null_count
UNION ALL SELECT 'projects' AS table_name, 'id' AS column_name, 1 AS ordinal, 'bigint' AS data_type, false AS is_free_text, (SELECT count(id) FROM projects) AS non_null_count
UNION ALL SELECT 'projects' AS table_name, 'project_name' AS column_name, 2 AS ordinal, 'string' AS data_type, false AS is_free_text, (SELECT count(project_name) FROM projects) AS non_null_count
UNION ALL SELECT 'projects' AS table_name, 'owner_nombre' AS column_name, 3 AS ordinal, 'string' AS data_type, false AS is_free_text, (SELECT count(owner_nombre) FROM projects) AS non_null_count
UNION ALL SELECT 'projects' AS table_name, 'collaborator_emails' AS column_name, 4 AS ordinal, 'string' AS data_type, true AS is_free_text, (SELECT count(collaborator_emails) FROM projects) AS non_null_count
UNION ALL SELECT 'projects' AS table_name, 'notes' AS column_name, 5 AS ordinal, 'string' AS data_type, true AS is_free_text, (SELECT count(notes) FROM projects) AS non_null_count
UNION ALL SELECT 'projects' AS table_name, 'created_at' AS column_name, 6 AS ordinal, 'timestamp_ntz' AS data_type, false AS is_free_text, (SELECT count(created_at) FROM projects) AS non_null_count
UNION ALL SELECT 'contacts' AS table_name, 'id' AS column_name, 1 AS ordinal, 'bigint' AS data_type, false AS is_free_text, (SELECT count(id) FROM contacts) AS non_null_count
UNION ALL SELECT 'contacts' AS table_name, 'pessoa' AS column_name, 2 AS ordinal, 'string' AS data_type, false AS is_free_text, (SELECT count(pessoa) FROM contacts) AS non_null_count
UNION ALL SELECT 'contacts' AS table_name, 'mail' AS column_name, 3 AS ordinal, 'string' AS data_type, false AS is_free_text, (SELECT count(mail) FROM contacts) AS non_null_count
UNION ALL SELECT 'contacts' AS table_name, 'telefone' AS column_name, 4 AS ordinal, 'string' AS data_type, false AS is_free_text, (SELECT count(telefone) FROM contacts) AS non_null_count
UNION ALL SELECT 'contacts' AS table_name, 'observacoes' AS column_name, 5 AS ordinal, 'string' AS data_type, true AS is_free_text, (SELECT count(observacoes) FROM contacts) AS non_null_count
UNION ALL SELECT 'contacts' AS table_name, 'created_at' AS column_name, 6 AS ordinal, 'timestamp_ntz' AS data_type, false AS is_free_text, (SELECT count(created_at) FROM contacts) AS non_null_count
UNION ALL SELECT 'reviews' AS table_name, 'id' AS column_name, 1 AS ordinal, 'bigint' AS data_type, false AS is_free_text, (SELECT count(id) FROM reviews) AS non_null_count
UNION ALL SELECT 'reviews' AS table_name, 'product_name' AS column_name, 2 AS ordinal, 'string' AS data_type, false AS is_free_text, (SELECT count(product_name) FROM reviews) AS non_null_count
UNION ALL SELECT 'reviews' AS table_name, 'reviewer' AS column_name, 3 AS ordinal, 'string' AS data_type, false AS is_free_text, (SELECT count(reviewer) FROM reviews) AS non_null_count
UNION ALL SELECT 'reviews' AS table_name, 'review_text' AS column_name, 4 AS ordinal, 'string' AS data_type, true AS is_free_text, (SELECT count(review_text) FROM reviews) AS non_null_count
UNION ALL SELECT 'reviews' AS table_name, 'reviewer_contact' AS column_name, 5 AS ordinal, 'string' AS data_type, false AS is_free_text, (SELECT count(reviewer_contact) FROM reviews) AS non_null_count
UNION ALL SELECT 'reviews' AS table_name, 'rating' AS column_name, 6 AS ordinal, 'int' AS data_type, false AS is_free_text, (SELECT count(rating) FROM reviews) AS non_null_count
UNION ALL SELECT 'reviews' AS table_name, 'created_at' AS column_name, 7 AS ordinal, 'timestamp_ntz' AS data_type, false AS is_free_text, (SELECT count(created_at) FROM reviews) AS non_null_count
UNION ALL SELECT 'order_docs' AS table_name, 'doc_id' AS column_name, 1 AS ordinal, 'string' AS data_type, false AS is_free_text, (SELECT count(doc_id) FROM order_docs) AS non_null_count
UNION ALL SELECT 'order_docs' AS table_name, 'customer_id' AS column_name, 2 AS ordinal, 'bigint' AS data_type, false AS is_free_text, (SELECT count(customer_id) FROM order_docs) AS non_null_count
UNION ALL SELECT 'order_docs' AS table_name, 'customer' AS column_name, 3 AS ordinal, 'struct<info:struct<full_name:string,email:string,phone:string>,segment:string>' AS data_type, false AS is_free_text, (SELECT count(customer) FROM order_docs) AS non_null_count
UNION ALL SELECT 'order_docs' AS table_name, 'shipping' AS column_name, 4 AS ordinal, 'struct<recipient:string,phone:string,city:string>' AS data_type, false AS is_free_text, (SELECT count(shipping) FROM order_docs) AS non_null_count
UNION ALL SELECT 'order_docs' AS table_name, 'lines' AS column_name, 5 AS ordinal, 'array<struct<sku:string,qty:int,unit_price:double>>' AS data_type, false AS is_free_text, (SELECT count(lines) FROM order_docs) AS non_null_count
UNION ALL SELECT 'order_docs' AS table_name, 'notes' AS column_name, 6 AS ordinal, 'string' AS data_type, true AS is_free_text, (SELECT count(notes) FROM order_docs) AS non_null_count
UNION ALL SELECT 'order_docs' AS table_name, 'created_at' AS column_name, 7 AS ordinal, 'timestamp_ntz' AS data_type, false AS is_free_text, (SELECT count(created_at) FROM order_docs) AS non_null_count
UNION ALL SELECT 'team_docs' AS table_name, 'doc_id' AS column_name, 1 AS ordinal, 'string' AS data_type, false AS is_free_text, (SELECT count(doc_id) FROM team_docs) AS non_null_count
UNION ALL SELECT 'team_docs' AS table_name, 'project_name' AS column_name, 2 AS ordinal, 'string' AS data_type, false AS is_free_text, (SELECT count(project_name) FROM team_docs) AS non_null_count
UNION ALL SELECT 'team_docs' AS table_name, 'reviewer' AS column_name, 3 AS ordinal, 'struct<name:string,email:string>' AS data_type, false AS is_free_text, (SELECT count(reviewer) FROM team_docs) AS non_null_count
UNION ALL SELECT 'team_docs' AS table_name, 'team' AS column_name, 4 AS ordinal, 'array<struct<member_name:string,member_email:string,role:string>>' AS data_type, false AS is_free_text, (SELECT count(team) FROM team_docs) AS non_null_count
UNION ALL SELECT 'team_docs' AS table_name, 'metadata' AS column_name, 5 AS ordinal, 'struct<hired_by:string,tags:array<string>>' AS data_type, false AS is_free_text, (SELECT count(metadata) FROM team_docs) AS non_null_count
UNION ALL SELECT 'team_docs' AS table_name, 'created_at' AS column_name, 6 AS ordinal, 'timestamp_ntz' AS data_type, false AS is_free_text, (SELECT count(created_at) FROM team_docs) AS non_null_count
