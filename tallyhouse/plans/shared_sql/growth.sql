CASE WHEN $1 IS NOT NULL OR $2 IS NOT NULL THEN coalesce($1, 0) - coalesce($2, 0) END
