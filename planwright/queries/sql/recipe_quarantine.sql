-- uses: recipe_extract
SELECT * FROM recipe_extract WHERE reject_reason IS NOT NULL
