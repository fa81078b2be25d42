"""Names and column lists shared by the jobs.

Raw tables are all text, in the export's column order.  The model column
lists fix the output order of each staged, intermediate and mart model.
"""

from __future__ import annotations

from datetime import datetime, timezone

RAW_TABLES = (
    "instagram_media",
    "instagram_media_insights",
    "instagram_comments",
    "tiktok_posts",
    "tiktok_comments",
)

# Columns each export file must carry to be loaded at all.
REQUIRED_COLUMNS = {
    "instagram_media": ("id", "username", "timestamp"),
    "instagram_media_insights": ("id", "reach", "views"),
    "instagram_comments": ("post_id", "comment_id", "predicted_sentiment"),
    "tiktok_posts": ("item_id", "create_time", "business_username"),
    "tiktok_comments": ("post_id", "comment_id", "predicted_sentiment"),
}

# Primary key column of each raw table.
RAW_KEYS = {
    "instagram_media": "id",
    "instagram_media_insights": "id",
    "instagram_comments": "comment_id",
    "tiktok_posts": "item_id",
    "tiktok_comments": "comment_id",
}

# Key columns of the models that later loads change row by row.
MODEL_KEYS = {
    "stg_instagram_media": ("content_id",),
    "stg_instagram_insights": ("content_id",),
    "stg_tiktok_posts": ("content_id",),
    "mart_content_performance": ("platform", "content_id"),
    "mart_comment_sentiment": ("platform", "comment_id"),
    "mart_content_with_sentiment": ("platform", "content_id"),
}

LOAD_ID = "_load_id"
ROW_ID = "_row_id"
LINEAGE_COLUMNS = (LOAD_ID, ROW_ID)

PLATFORMS = ("instagram", "tiktok")

# Sentiment labels as the classifier emits them (Portuguese).
SENTIMENT_LABELS = ("positivo", "neutro", "negativo")
POSITIVE, NEUTRAL, NEGATIVE = SENTIMENT_LABELS

# Weekday names, Sunday (0) to Saturday (6), without accents.
WEEKDAY_NAMES = (
    "domingo", "segunda-feira", "terca-feira", "quarta-feira",
    "quinta-feira", "sexta-feira", "sabado",
)

# Reporting period: half-open, start included, end excluded, UTC.
PERIOD_START = datetime(2025, 3, 1, tzinfo=timezone.utc)
PERIOD_END = datetime(2026, 4, 1, tzinfo=timezone.utc)

INSIGHT_COUNTERS = (
    "likes", "reach", "saved", "views", "shares", "follows",
    "comments", "replies", "profile_visits", "total_interactions",
)

TIKTOK_LONG_COLUMNS = (
    "likes", "comments", "shares", "video_views", "reach", "favorites",
    "profile_views", "new_followers", "total_time_watched",
)
TIKTOK_DECIMAL_COLUMNS = ("average_time_watched", "full_video_watched_rate", "video_duration")
TIKTOK_CLICK_COLUMNS = (
    "app_download_clicks", "lead_submissions", "phone_number_clicks", "website_clicks",
)

STG_INSTAGRAM_MEDIA = (
    "platform", "content_id", "account_name", "published_at", "content_source",
    "media_type", "content_format", "like_count", "comments_count", "is_comment_enabled",
)
STG_INSTAGRAM_INSIGHTS = ("platform", "content_id", "content_source") + INSIGHT_COUNTERS
STG_TIKTOK_POSTS = (
    ("platform", "content_id", "account_name", "published_at", "content_format")
    + TIKTOK_LONG_COLUMNS + TIKTOK_DECIMAL_COLUMNS + TIKTOK_CLICK_COLUMNS
)
STG_COMMENTS = (
    "platform", "content_id", "comment_id", "comment_timestamp", "sentiment",
    "confidence_sentiment",
)
INT_INSTAGRAM_METRICS = STG_INSTAGRAM_MEDIA + INSIGHT_COUNTERS
UNIFIED_METRICS = (
    "likes", "comments", "shares", "views", "reach", "saves_or_favorites",
    "profile_visits_or_profile_views", "new_followers_or_follows", "total_interactions",
)
INT_CONTENT_UNIFIED = (
    ("platform", "content_id", "account_name", "published_at", "content_format")
    + UNIFIED_METRICS + ("video_duration", "engagement_total", "engagement_rate")
)
MART_CONTENT_PERFORMANCE = (
    "platform", "content_id", "account_name", "published_at", "publish_date", "weekday",
    "content_format", "likes", "comments", "shares", "reach", "views",
    "engagement_total", "engagement_rate", "video_duration",
)
MART_CONTENT_WITH_SENTIMENT = (
    "platform", "content_id", "account_name", "content_format", "engagement_rate",
    "total_comments_with_sentiment", "positive_comments", "neutral_comments",
    "negative_comments", "negative_comment_rate",
)

RATE_TYPE = "decimal(35,21)"
MEASURE_TYPE = "decimal(38,18)"
