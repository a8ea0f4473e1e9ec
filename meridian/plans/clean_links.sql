-- One row per link_id of the feed (re-delivered rows are exact copies).
SELECT DISTINCT link_id, src, dst, anchor_text, crawled_at FROM web_links
