-- The rows of `inputs`, scored by the model in use and explained.
WITH people AS {scored}
SELECT *, CASE
    WHEN has_disease >= 0.7 AND len(reasons) >= 3 THEN 'High confidence due to many risk factors: '
        || array_to_string(reasons[:3], ', ')
        || IF(len(reasons) > 3, printf(' and %d other factors', len(reasons) - 3), '')
    WHEN has_disease >= 0.7 AND len(reasons) > 0 THEN 'High confidence due to: ' || array_to_string(reasons, ', ')
    WHEN has_disease >= 0.7 THEN printf('High confidence (Risk Score: %.1f)', lifestyle_score)
    WHEN has_disease >= 0.5 AND len(reasons) > 0 THEN 'Some risk factors: ' || array_to_string(reasons[:2], ', ')
    WHEN has_disease >= 0.5 THEN 'Moderate risk'
    WHEN len(reasons) > 0 THEN 'Low risk despite: ' || array_to_string(reasons[:2], ', ')
    ELSE 'All indicators are within normal limits'
END AS explanation
FROM {reasons}
