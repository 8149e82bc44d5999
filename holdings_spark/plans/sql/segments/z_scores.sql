-- The standardized point of the columns "features" and "scale".
[coalesce((features[i] - scale[i].mean) / scale[i].deviation, 0) FOR i IN [1, 2, 3, 4]]
