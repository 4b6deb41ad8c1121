"""Fleet-level analysis: hub counts, geographic distribution and sampling."""
