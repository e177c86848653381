SELECT request_id, error_code, error_field, probability.has_disease, prediction, risk_level, explanation
FROM {score_api_requests}
