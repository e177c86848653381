WITH inputs AS {scorable_rows} SELECT id, has_disease, explanation FROM {explained}
