"""Stream building blocks: window means with watermark, stateful running counts, replay, latency, sinks."""
