WITH members AS ${json_members}
SELECT aspect, shape, count(*) AS line_count
FROM (
    SELECT 'line' AS aspect, if(is_object, 'object', 'invalid') AS shape FROM members
    UNION ALL
    SELECT 'key_set', coalesce(array_to_string(list_sort(list_distinct(keys)), ','), '') FROM members WHERE is_object
    UNION ALL
    SELECT 'value_type',
        CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(coalesce(kind, 'null')) END
    FROM (SELECT kinds[list_position(keys, 'value')] AS kind FROM members WHERE is_object)
)
GROUP BY 1, 2
