-- AUC and average precision from each positive's comparison with every row of its model and split.
WITH positives AS (
    SELECT model_version, dataset_split,
        avg((sign(p.probability - o.probability) + 1) / 2) FILTER (o.y_true = 0) AS wins,
        avg(o.y_true) FILTER (o.probability >= p.probability) AS precision
    FROM model_scores p JOIN model_scores o USING (model_version, dataset_split)
    WHERE p.y_true = 1
    GROUP BY model_version, dataset_split, p.order_id
), quality AS (
    SELECT model_version, dataset_split, avg(wins) AS auc, avg(precision) AS avg_precision FROM positives GROUP BY ALL
), sizes AS (
    SELECT model_version, dataset_split, count(*) FILTER (y_true = 1) AS positives, count(*) FILTER (y_true = 0) AS negatives
    FROM model_scores
    GROUP BY ALL
)
SELECT * FROM sizes LEFT JOIN quality USING (model_version, dataset_split)
