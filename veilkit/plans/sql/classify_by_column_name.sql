-- Kind of every top-level column from its name alone.
WITH c AS (
  SELECT 'customers' AS table_name, 'id' AS column_name
  UNION ALL SELECT 'customers' AS table_name, 'customer_name' AS column_name
  UNION ALL SELECT 'customers' AS table_name, 'contact_email' AS column_name
  UNION ALL SELECT 'customers' AS table_name, 'created_at' AS column_name
  UNION ALL SELECT 'employees' AS table_name, 'id' AS column_name
  UNION ALL SELECT 'employees' AS table_name, 'full_name' AS column_name
  UNION ALL SELECT 'employees' AS table_name, 'work_email' AS column_name
  UNION ALL SELECT 'employees' AS table_name, 'personal_mail' AS column_name
  UNION ALL SELECT 'employees' AS table_name, 'department' AS column_name
  UNION ALL SELECT 'employees' AS table_name, 'created_at' AS column_name
  UNION ALL SELECT 'articles' AS table_name, 'id' AS column_name
  UNION ALL SELECT 'articles' AS table_name, 'title' AS column_name
  UNION ALL SELECT 'articles' AS table_name, 'author_name' AS column_name
  UNION ALL SELECT 'articles' AS table_name, 'content' AS column_name
  UNION ALL SELECT 'articles' AS table_name, 'reviewer_email' AS column_name
  UNION ALL SELECT 'articles' AS table_name, 'published_at' AS column_name
  UNION ALL SELECT 'support_tickets' AS table_name, 'id' AS column_name
  UNION ALL SELECT 'support_tickets' AS table_name, 'ticket_subject' AS column_name
  UNION ALL SELECT 'support_tickets' AS table_name, 'requester_nome' AS column_name
  UNION ALL SELECT 'support_tickets' AS table_name, 'requester_correio' AS column_name
  UNION ALL SELECT 'support_tickets' AS table_name, 'assigned_to_person' AS column_name
  UNION ALL SELECT 'support_tickets' AS table_name, 'description' AS column_name
  UNION ALL SELECT 'support_tickets' AS table_name, 'status' AS column_name
  UNION ALL SELECT 'support_tickets' AS table_name, 'created_at' AS column_name
  UNION ALL SELECT 'support_tickets' AS table_name, 'updated_at' AS column_name
  UNION ALL SELECT 'projects' AS table_name, 'id' AS column_name
  UNION ALL SELECT 'projects' AS table_name, 'project_name' AS column_name
  UNION ALL SELECT 'projects' AS table_name, 'owner_nombre' AS column_name
  UNION ALL SELECT 'projects' AS table_name, 'collaborator_emails' AS column_name
  UNION ALL SELECT 'projects' AS table_name, 'notes' AS column_name
  UNION ALL SELECT 'projects' AS table_name, 'created_at' AS column_name
  UNION ALL SELECT 'contacts' AS table_name, 'id' AS column_name
  UNION ALL SELECT 'contacts' AS table_name, 'pessoa' AS column_name
  UNION ALL SELECT 'contacts' AS table_name, 'mail' AS column_name
  UNION ALL SELECT 'contacts' AS table_name, 'telefone' AS column_name
  UNION ALL SELECT 'contacts' AS table_name, 'observacoes' AS column_name
  UNION ALL SELECT 'contacts' AS table_name, 'created_at' AS column_name
  UNION ALL SELECT 'reviews' AS table_name, 'id' AS column_name
  UNION ALL SELECT 'reviews' AS table_name, 'product_name' AS column_name
  UNION ALL SELECT 'reviews' AS table_name, 'reviewer' AS column_name
  UNION ALL SELECT 'reviews' AS table_name, 'review_text' AS column_name
  UNION ALL SELECT 'reviews' AS table_name, 'reviewer_contact' AS column_name
  UNION ALL SELECT 'reviews' AS table_name, 'rating' AS column_name
  UNION ALL SELECT 'reviews' AS table_name, 'created_at' AS column_name
  UNION ALL SELECT 'order_docs' AS table_name, 'doc_id' AS column_name
  UNION ALL SELECT 'order_docs' AS table_name, 'customer_id' AS column_name
  UNION ALL SELECT 'order_docs' AS table_name, 'customer' AS column_name
  UNION ALL SELECT 'order_docs' AS table_name, 'shipping' AS column_name
  UNION ALL SELECT 'order_docs' AS table_name, 'lines' AS column_name
  UNION ALL SELECT 'order_docs' AS table_name, 'notes' AS column_name
  UNION ALL SELECT 'order_docs' AS table_name, 'created_at' AS column_name
  UNION ALL SELECT 'team_docs' AS table_name, 'doc_id' AS column_name
  UNION ALL SELECT 'team_docs' AS table_name, 'project_name' AS column_name
  UNION ALL SELECT 'team_docs' AS table_name, 'reviewer' AS column_name
  UNION ALL SELECT 'team_docs' AS table_name, 'team' AS column_name
  UNION ALL SELECT 'team_docs' AS table_name, 'metadata' AS column_name
  UNION ALL SELECT 'team_docs' AS table_name, 'created_at' AS column_name
), n AS (SELECT table_name, column_name, lower(column_name) AS n FROM c)
SELECT table_name, column_name,
  CASE WHEN contains(n, 'email') OR contains(n, 'e-mail') OR contains(n, 'mail') OR contains(n, 'correo') OR contains(n, 'correio') THEN 'email'
       WHEN contains(n, 'phone') OR contains(n, 'telephone') OR contains(n, 'telefone') OR contains(n, 'tel') OR contains(n, 'fone') OR contains(n, 'mobile') OR contains(n, 'cell') OR contains(n, 'celular') OR contains(n, 'movil') OR contains(n, 'movel') OR contains(n, 'whatsapp') OR contains(n, 'numero') OR contains(n, 'number') THEN 'phone'
       WHEN NOT (contains(n, 'title') OR contains(n, 'titulo') OR contains(n, 'subject') OR contains(n, 'assunto') OR contains(n, 'product') OR contains(n, 'produto') OR contains(n, 'item') OR contains(n, 'project') OR contains(n, 'projeto') OR contains(n, 'description') OR contains(n, 'descricao') OR contains(n, 'content') OR contains(n, 'conteudo') OR contains(n, 'text') OR contains(n, 'texto') OR contains(n, 'note') OR contains(n, 'nota') OR contains(n, 'observation') OR contains(n, 'observacao') OR contains(n, 'date') OR contains(n, 'data') OR contains(n, 'amount') OR contains(n, 'quantia') OR contains(n, 'price') OR contains(n, 'preco') OR contains(n, 'value') OR contains(n, 'valor') OR contains(n, 'id') OR contains(n, 'identifier') OR contains(n, 'identificador') OR contains(n, 'observacoes') OR contains(n, 'phone') OR contains(n, 'telephone') OR contains(n, 'telefone') OR contains(n, 'email')) AND (contains(n, 'name') OR contains(n, 'nome') OR contains(n, 'namen') OR contains(n, 'nombre') OR contains(n, 'first_name') OR contains(n, 'last_name') OR contains(n, 'full_name') OR contains(n, 'firstname') OR contains(n, 'lastname') OR contains(n, 'fullname') OR contains(n, 'author') OR contains(n, 'autor') OR contains(n, 'creator') OR contains(n, 'criador') OR contains(n, 'owner') OR contains(n, 'proprietario') OR contains(n, 'user') OR contains(n, 'usuario') OR contains(n, 'reviewer') OR contains(n, 'revisor') OR contains(n, 'approver') OR contains(n, 'aprovador') OR contains(n, 'contact') OR contains(n, 'contato') OR contains(n, 'person') OR contains(n, 'pessoa') OR contains(n, 'client') OR contains(n, 'cliente') OR contains(n, 'customer') OR contains(n, 'assigned')) THEN 'name'
       ELSE 'none' END AS pii_type
FROM n
