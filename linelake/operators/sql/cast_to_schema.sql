-- uses: typed_bronze
SELECT $update FROM typed_bronze
