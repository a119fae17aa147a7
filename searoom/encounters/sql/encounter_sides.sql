-- Each encounter once per vessel.
SELECT *, unnest(['a', 'b']) AS side, unnest([mmsi_a, mmsi_b]) AS mmsi FROM closest_moment
