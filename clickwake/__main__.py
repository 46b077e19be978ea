from clickwake.cli import main

main()
