from sparkscore.cli import main

main()
