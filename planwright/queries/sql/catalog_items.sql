SELECT rtrim(code, ' ') AS code, description, rtrim(corrected_code, ' ') AS corrected_code
FROM catalog_entries
WHERE kind = 'ITEM'
