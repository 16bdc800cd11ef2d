SELECT * FROM catalog_answers
