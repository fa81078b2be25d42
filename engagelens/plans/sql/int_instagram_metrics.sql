-- uses: stg_instagram_media, stg_instagram_insights
SELECT m.platform, m.content_id, m.account_name, m.published_at, m.content_source, m.media_type,
       m.content_format, m.like_count, m.comments_count, m.is_comment_enabled,
       i.likes, i.reach, i.saved, i.views, i.shares, i.follows, i.comments, i.replies,
       i.profile_visits, i.total_interactions
FROM stg_instagram_media m
LEFT JOIN stg_instagram_insights i ON m.content_id = i.content_id
