-- Every line with its envelope, its needed images as maps of text, and what is wrong with it.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM change_lines
), fields AS (
    SELECT * EXCLUDE (doc),
        coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
        CASE WHEN json_type(doc, '$.db') = 'VARCHAR' THEN doc ->> '$.db' END AS db,
        CASE WHEN json_type(doc, '$.table') = 'VARCHAR' THEN doc ->> '$.table' END AS table_name,
        CASE WHEN json_type(doc, '$.seq') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.seq' AS BIGINT) END AS seq,
        doc ->> '$.op' AS op,
        CASE WHEN op <> 'c' AND json_type(doc, '$.before') = 'OBJECT'
            THEN from_json(doc -> '$.before', '"MAP(VARCHAR, VARCHAR)"') END AS old_fields,
        CASE WHEN op <> 'd' AND json_type(doc, '$.after') = 'OBJECT'
            THEN from_json(doc -> '$.after', '"MAP(VARCHAR, VARCHAR)"') END AS new_fields
    FROM parsed
)
SELECT *,
    CASE WHEN NOT is_object THEN 'not_json'
         WHEN db IS NULL OR table_name IS NULL OR seq IS NULL THEN 'bad_envelope'
         WHEN op IS NULL OR op NOT IN ('c', 'u', 'd') THEN 'unknown_op'
         WHEN op <> 'c' AND old_fields IS NULL THEN 'missing_image'
         WHEN op <> 'd' AND new_fields IS NULL THEN 'missing_image'
    END AS reason
FROM fields
