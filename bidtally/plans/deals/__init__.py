"""The deal aggregate: requests, bids, impressions and revenue per day, buyer, deal and request attributes."""
