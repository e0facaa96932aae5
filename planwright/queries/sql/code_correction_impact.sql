-- uses: clean_bom, catalog_items
SELECT old_code, new_code, EXISTS (FROM catalog_items WHERE code = new_code) AS new_code_listed,
       (SELECT count(*) FROM clean_bom WHERE material_code = old_code) AS bom_rows,
       (SELECT count(DISTINCT product_code) FROM clean_bom WHERE material_code = old_code) AS product_count,
       (SELECT count(DISTINCT product_code) FROM clean_bom a JOIN clean_bom b USING (product_code)
        WHERE a.material_code = old_code AND b.material_code = new_code) AS merged_products,
       (SELECT count(*) FROM recipes WHERE rtrim(material_code, ' ') = old_code) AS stored_rows
FROM (SELECT DISTINCT code AS old_code, corrected_code AS new_code FROM catalog_items WHERE corrected_code IS NOT NULL)
