-- Feature names that contain a fragment of a barred column.
SELECT model_version, feature, bool_or(stage = 'used') AS is_used, CASE
    WHEN regexp_matches(lower(feature), 'return_(id|date|reason|scenario|status)|item_condition|refund|is_returned')
        OR regexp_matches(lower(feature), 'score_id|risk_(score|tier)|scored_at|shap|delivery_da(te|ys)|delay_days')
        THEN 'post_event'
    WHEN regexp_matches(lower(feature), '_id|supplier|customer_phone|(customer|product|courier|promo)_name')
        THEN 'identity'
    ELSE 'none' END AS suspicion,
    is_used AND suspicion != 'none' AS needs_review
FROM feature_lists
GROUP BY model_version, feature
