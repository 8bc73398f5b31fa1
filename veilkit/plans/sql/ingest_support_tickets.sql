-- Latest version of each ticket, rows without id or update time left out.
SELECT id, ticket_subject, requester_nome, requester_correio, assigned_to_person, description, status, created_at, updated_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn
  FROM support_tickets WHERE id IS NOT NULL AND updated_at IS NOT NULL
) WHERE rn = 1
