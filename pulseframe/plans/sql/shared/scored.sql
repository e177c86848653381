FROM {scored_by_all} WHERE recency = 1
