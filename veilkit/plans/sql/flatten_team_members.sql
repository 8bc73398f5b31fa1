-- One row per team member of the project team documents.
SELECT doc_id, CAST(pos AS INTEGER) AS position, m.member_name AS member_name, m.member_email AS member_email, m.role AS role
FROM (SELECT doc_id, unnest(team) AS m, generate_subscripts(team, 1) AS pos FROM team_docs WHERE len(team) > 0)
