SELECT l_suppkey AS supplier_key, year(l_shipdate) AS ship_year,
    count(DISTINCT p_partkey) AS parts,
    count(DISTINCT [p_brand]) AS brands,
    count(DISTINCT [p_type]) AS part_types,
    count(DISTINCT [p_name]) AS part_names
FROM lineitem JOIN part ON p_partkey = l_partkey
GROUP BY 1, 2
