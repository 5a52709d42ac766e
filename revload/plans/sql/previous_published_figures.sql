-- replaces as_of: previous_as_of
-- uses: published_figures
SELECT * FROM published_figures
