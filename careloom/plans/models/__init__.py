"""Jobs for hosted language and speech models."""
