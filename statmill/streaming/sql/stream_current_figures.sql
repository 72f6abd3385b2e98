-- uses: current_figures
SELECT * FROM current_figures
