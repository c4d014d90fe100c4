SELECT * FROM catalog_objects WHERE type_desc IN ('USER_TABLE', 'VIEW')
