-- uses:
SELECT * FROM instagram_media
