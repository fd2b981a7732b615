-- uses: banded_forecasts, baseline_leaderboard
SELECT f.* FROM banded_forecasts f JOIN baseline_leaderboard b ON b.store_id = f.store_id AND best_model = model
