-- Keyword in a step's description and the category it gives, in order of precedence.
SELECT * FROM (VALUES
    (1, 'CALA', 'CALADO'), (2, 'EMPLA', 'EMPLACADO'), (3, 'ENCOL', 'ENCOLADO'), (4, 'IMPR', 'IMPRESION'),
    (5, 'MULTI', 'MULTIPLE'), (6, 'PEGA', 'PEGADO'), (7, 'PLIZ', 'PLIZADO'), (8, 'EMBAL', 'OTRO'),
    (9, 'TROQUE', 'TROQUELADO'), (10, 'TROZ', 'TROZADO')
) AS rules(place, keyword, category)
