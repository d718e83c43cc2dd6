-- uses: typed_bronze, typed_legacy
SELECT $update FROM typed_bronze
UNION ALL
SELECT * EXCLUDE (dt) REPLACE ('v0' AS model_version) FROM typed_legacy
