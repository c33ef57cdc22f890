-- One curve point per model and distinct test score.
SELECT DISTINCT model_version, dense_rank() OVER flagged AS point_no, probability AS threshold,
    sum(y_true) OVER flagged::BIGINT AS tp, sum(1 - y_true) OVER flagged::BIGINT AS fp,
    tp / nullif(sum(y_true) OVER model, 0) AS recall,
    fp / nullif(sum(1 - y_true) OVER model, 0) AS false_positive_rate, tp / (tp + fp) AS precision
FROM model_scores
WHERE dataset_split = 'test'
WINDOW model AS (PARTITION BY model_version), flagged AS (PARTITION BY model_version ORDER BY probability DESC)
