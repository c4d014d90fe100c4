(coalesce($1, 0) - $2)::DOUBLE / nullif($2, 0)::DOUBLE
