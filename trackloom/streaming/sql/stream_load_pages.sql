-- The stream ends with what one batch pass over all pages gives.
-- uses: scan_pages
SELECT * FROM scan_pages
