FROM {clean_rows}
WHERE gender IN (1, 2) AND cholesterol IN (1, 2, 3) AND gluc IN (1, 2, 3)
  AND smoke IN (0, 1) AND alco IN (0, 1) AND active IN (0, 1)
