-- uses: walk_forward_folds
WITH folds AS (
    SELECT test_fold, min(row_no) AS train_rows FROM walk_forward_folds WHERE test_fold IS NOT NULL GROUP BY 1
), majorities AS (
    SELECT *, (SELECT (avg(label) > 0.5)::INT FROM walk_forward_folds WHERE row_no < train_rows) AS majority FROM folds
), predictions AS (
    SELECT unnest(['direction', 'majority']) AS predictor, unnest([is_rate_cut, majority]) AS prediction,
           test_fold AS fold, train_rows, label
    FROM walk_forward_folds JOIN majorities USING (test_fold)
), scores AS (
    SELECT predictor, fold, train_rows, count(*) AS test_rows, avg((prediction = label)::INT) AS accuracy,
           coalesce(avg(label) FILTER (prediction = 1), 0) AS precision_score,
           coalesce(avg(prediction) FILTER (label = 1), 0) AS recall,
           coalesce(2 * sum(prediction * label) / nullif(sum(prediction + label), 0), 0) AS f1
    FROM predictions
    GROUP BY 1, 2, 3
)
FROM scores
UNION ALL
SELECT predictor, 0, NULL, NULL, avg(accuracy), avg(precision_score), avg(recall), avg(f1) FROM scores GROUP BY 1
