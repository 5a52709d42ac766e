-- uses: previous_published_figures, published_figures
SELECT * FROM previous_published_figures
UNION ALL
SELECT * FROM published_figures
