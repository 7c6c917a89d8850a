"""Analytics beyond the published reports. Sale lines count once, without dimension fan-out."""
