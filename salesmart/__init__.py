"""salesmart"""
