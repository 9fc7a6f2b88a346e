"""The deployable jobs: train, replay, score and sync, alone or together. All take their paths as arguments."""
