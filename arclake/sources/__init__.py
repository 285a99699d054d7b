"""Page tables, snapshot storage and HTTP transports."""
