-- uses: usable_bronze
SELECT $update FROM usable_bronze
