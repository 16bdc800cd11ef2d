-- The attributes, each with its value as JSON if that is one complete object.
SELECT *, CASE WHEN json_type(try_cast(value AS JSON)) = 'OBJECT' THEN try_cast(value AS JSON) END
              AS fields
FROM catalog_attributes
