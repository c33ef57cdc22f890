-- The confusion matrix and its measures from the side of each class.
WITH sides AS (
    SELECT model_version, y_true, (probability >= 0.5)::INT AS predicted, unnest([0, 1]) AS actual_class
    FROM model_scores
    WHERE dataset_split = 'test'
)
SELECT model_version, actual_class, count(*) FILTER (y_true = actual_class AND predicted = 0) AS pred_0,
    count(*) FILTER (y_true = actual_class AND predicted = 1) AS pred_1, pred_0 + pred_1 AS support,
    coalesce(avg((y_true = predicted)::INT) FILTER (predicted = actual_class), 0) AS precision,
    coalesce(avg((y_true = predicted)::INT) FILTER (y_true = actual_class), 0) AS recall,
    coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
FROM sides
GROUP BY model_version, actual_class
