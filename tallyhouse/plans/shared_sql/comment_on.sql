[
    entry.property_value FOR entry IN property_list
    IF entry.minor_id = $1 AND entry.property_name = 'MS_Description'
        AND entry.class_desc = 'OBJECT_OR_COLUMN'
][1]
