-- uses: reply_parents
SELECT t.platform, t.root_id AS root_comment_id, any_value(t.root_content) AS content_id,
       count(*) - 1 AS replies, max(t.depth) AS max_depth,
       count(*) FILTER (WHERE t.depth > 0 AND t.sentiment = 'negativo') AS negative_replies
FROM (
    WITH RECURSIVE found AS (
        SELECT platform, comment_id, comment_id AS root_id, content_id AS root_content, 0 AS depth, sentiment
        FROM reply_parents WHERE parent_id IS NULL
        UNION ALL
        SELECT r.platform, r.comment_id, f.root_id, f.root_content, f.depth + 1, r.sentiment
        FROM found f JOIN reply_parents r ON r.platform = f.platform AND r.parent_id = f.comment_id
    )
    SELECT * FROM found
) t
GROUP BY t.platform, t.root_id
