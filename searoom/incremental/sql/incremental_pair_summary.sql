-- After the last load, the stored summary equals the one computed in a single pass.
SELECT * FROM pair_summary
